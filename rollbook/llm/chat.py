"""Chat formatting for messages with typed content parts, using only built-in DataFrame functions.

A message has ``conv_id``, ``turn``, ``role`` and ``parts``, a list of text, image, audio and document parts. It is
rendered as ``<|turn|>role<|say|>content<|end|>``. The content lists the parts in order, one per line. Text is rendered
inline, and an attachment becomes a placeholder such as ``<|image|>``, which the model expands to many tokens.

Control tokens in a role or text are escaped by inserting a backslash after the first character, even if backslashes
are already there. Escaping is reversible, leaves other text unchanged, and prevents turn or placeholder injection.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.bloom import BloomFilter
from rollbook.sources.scratch import materialize_measured

TURN, SAY, END = "<|turn|>", "<|say|>", "<|end|>"
ASSISTANT = "assistant"
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURNS_PER_ROW = 256

# Matches after the opening "<" or "[" of a control token, for both this template and downstream tokenizers.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?SYS>|/?INST\]))"


def escape(text: Column) -> Column:
    """Escape control tokens in a text column."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}", "$1")


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only message."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Converts a part to its ``rendered`` text and, for attachments, its ``type``, ``uri`` and ``tokens``.

    An unknown or non-positive attachment size defaults to one patch, second or page. Parts with an unrecognized or
    null type are treated as text. Subclasses can override the ``visit_`` methods to support other models.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the type of a part."""
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, treating null as an empty string."""
        return _build_rendered_part(
            escape(F.coalesce(part["text"], F.lit(""))),
            F.lit(None),
            F.lit(None),
            F.lit(None),
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch, including partial patches."""
        patches_x, patches_y = (
            F.ceil(_valid_size_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _render_attachment(part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a token count proportional to the duration."""
        return _render_attachment(
            part, F.ceil(_valid_size_or_one(part["seconds"]) * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a fixed token count per page."""
        return _render_attachment(
            part, _valid_size_or_one(part["pages"]).cast("long") * self.tokens_per_page
        )


def format_conversations(
    messages_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Render messages into one row per ``conv_id`` and ``section``, a range of ``turns_per_row`` turn numbers.

    Most conversations fit in one section. Longer ones are split across tasks and can be rebuilt by concatenating
    their sections in order. The remaining output columns are (offsets are zero-based, in code points):

    - ``text`` and ``n_turns``.
    - ``loss_spans``: the ``start`` and ``length`` of each assistant message's content, which is the training target.
    - ``attachments``: the ``type``, ``uri`` and ``tokens`` of each placeholder, in order.
    - ``attachment_tokens``: the total token count of the attachments.

    A null role, text or parts list is treated as empty. Messages are sorted by turn, then role and content, and are
    not deduplicated. Messages with a null turn go in the null section, which comes last, and those with a null
    ``conv_id`` are grouped into one conversation. Other columns are ignored. Empty input returns no rows.
    """
    parts_df = messages_df.select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / turns_per_row).alias("section"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        F.transform(F.coalesce("parts", F.array()), visitor.visit).alias("parts"),
    )
    attachment_parts = F.filter("parts", lambda part: F.isnotnull(part["type"]))
    rendered_df = parts_df.withColumns(
        {
            "content": F.array_join("parts.rendered", "\n"),
            "attachments": F.transform(
                attachment_parts, lambda part: part.dropFields("rendered")
            ),
        }
    )
    prefix_length = F.length("role") + len(TURN + SAY)
    window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "content", "attachments"
    )
    end_offset = F.sum(prefix_length + F.length("content") + len(END)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = rendered_df.withColumn(
        "start", end_offset - len(END) - F.length("content")
    )
    turns = F.sort_array(
        F.collect_list(F.struct("start", "role", "content", "attachments"))
    )
    sections_df = offsets_df.groupBy("conv_id", "section").agg(turns.alias("turns"))

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(TURN), turn["role"], F.lit(SAY), turn["content"], F.lit(END)
        )

    def build_loss_span(turn: Column) -> Column:
        return F.struct(
            turn["start"].alias("start"), F.length(turn["content"]).alias("length")
        )

    attachments = F.flatten("turns.attachments")
    total_tokens = F.aggregate(
        attachments,
        F.lit(0).cast("long"),
        lambda acc, attachment: acc + attachment["tokens"],
    )
    return sections_df.select(
        "conv_id",
        "section",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.size("turns").alias("n_turns"),
        F.transform(
            F.filter("turns", lambda turn: turn["role"] == ASSISTANT), build_loss_span
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text`` fields."""

    def parse_turn(turn: Column) -> Column:
        role, content = (
            F.substring_index(F.substring_index(turn, END, 1), SAY, side)
            for side in (1, -1)
        )
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, rf"\Q{TURN}\E"), ""), parse_turn)


def extract_loss_spans(text: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            F.substring(text, (span["start"] + 1).cast("int"), span["length"])
        ),
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to reconcile each one with its source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256`` hashes all text in
    the loss mask. Sections are parsed in parallel, but hashing requires each conversation to fit in a single value.
    """
    multi_section_keys_df = (
        formatted_df.filter(~F.col("section").eqNullSafe(0))
        .select(F.xxhash64("conv_id").alias("key"))
        .distinct()
    )
    multi_section_keys_df, metrics = materialize_measured(
        multi_section_keys_df, conversations=F.count("*")
    )
    bloom_filter = BloomFilter.of(
        multi_section_keys_df, "key", metrics["conversations"]
    )
    keyed_df = formatted_df.withColumn("key", F.xxhash64("conv_id"))

    # Only conversations that may span multiple sections need a second shuffle.
    sorted_sections = F.sort_array(
        F.collect_list(F.struct(F.isnull("section"), "section", "transcript", "loss"))
    )
    grouped_sections = _parse_sections(
        bloom_filter.possible_hits(keyed_df, "key")
    ).groupBy("conv_id")
    merged_df = grouped_sections.agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_sections[name], "").alias(name)
            for name in ("transcript", "loss")
        ),
    )
    return merged_df.unionByName(
        _parse_sections(bloom_filter.certain_misses(keyed_df, "key")).drop("section")
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_sections(sections_df: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return sections_df.withColumn("turns", parse_turns(F.col("text"))).select(
        "conv_id",
        "section",
        F.size("turns").alias("n_turns"),
        F.length("text").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        F.array_join(extract_loss_spans(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
    )


def _render_attachment(part: Column, n_tokens: Column) -> Column:
    return _build_rendered_part(
        F.concat(F.lit("<|"), part["type"], F.lit("|>")),
        part["type"],
        part["uri"],
        n_tokens,
    )


def _build_rendered_part(
    rendered_text: Column, part_type: Column, uri: Column, n_tokens: Column
) -> Column:
    fields = F.struct(rendered_text, part_type, uri, n_tokens)
    return fields.cast(
        "struct<rendered: string, type: string, uri: string, tokens: long>"
    )


def _valid_size_or_one(size: Column) -> Column:
    return F.when((size > 0) & (size < float("inf")), size).otherwise(1)
