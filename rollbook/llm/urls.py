"""URL filtering with a blocklist and host/path rules, using only built-in DataFrame functions.

The blocklist may be as large as the crawl. A blocked Bloom filter of its canonical URLs lets nearly all unlisted rows
skip the shuffle. Only possible hits go through an exact hash join, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bloom import MAX_BLOCKS, BloomFilter
from rollbook.llm.carried import PassthroughColumns
from rollbook.operators.rows import compute_once
from rollbook.sources.scratch import materialize_measured

ALLOW, BLOCK = "allow", "block"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Matches tracking and empty query parameters.
_TRACKING_PARAM = r"^((utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|\z)|\z)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(f"A rule must allow or block a host in lower case: {self}")

    @property
    def name(self) -> str:
        """The host and the path, such as ``example.org/es/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``listed``, ``rule`` and ``verdict`` based on each row's ``url``.

    The longest matching rule takes precedence; ties go to the longer host, then to block rules. If no rule matches, a
    URL is blocked if it is ``listed``, meaning that a blocklist ``url`` has the same canonical form. A URL that is
    null or lacks ``://`` gets an empty host and path, and is allowed. Duplicate rows are preserved, duplicate
    blocklist entries have no effect, and an empty blocklist blocks nothing.

    Args:
        rules: Hand-written rules, compiled into the query plan. Use ``blocklist`` for long lists.
        max_blocks: Maximum Bloom filter size, in 64-byte blocks. Does not affect the result.
    """
    entries = compute_once(
        blocklist.select("url"), canonical=canonicalize_url(F.col("url"))
    )
    listed_urls, metrics = materialize_measured(
        entries.select("canonical").dropna().distinct(), urls=F.count("*")
    )
    bloom = BloomFilter.of(listed_urls, "canonical", metrics["urls"], max_blocks)

    url = F.col("url")
    output_cols = ["host", "path", "listed", "rule", "verdict"]
    passthrough = PassthroughColumns(pages, output_cols)
    canonicalized = compute_once(
        pages.select(*passthrough.hidden, url), canonical=canonicalize_url(url)
    )
    lookup = listed_urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    checked_hits = (
        bloom.possible_hits(canonicalized, "canonical")
        .join(lookup, "canonical", "left")
        .fillna({"listed": False})
    )
    bloom_misses = bloom.certain_misses(canonicalized, "canonical").withColumn(
        "listed", F.lit(False)
    )
    parsed = compute_once(
        checked_hits.unionByName(bloom_misses),
        host=extract_host(url),
        path=extract_path(url),
    )

    matched_rule = _best_matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        "ruling.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    classified = parsed.withColumn("ruling", matched_rule).withColumns(
        {"rule": F.col("ruling.rule"), "verdict": verdict}
    )
    return classified.select(*passthrough.restored, *output_cols)


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing ASCII letters only."""
    return F.translate(_extract_url_part(url, 1), _LOWER.upper(), _LOWER)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, leading ``www.``, trailing host dot, trailing slashes, fragment and
    tracking parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.array_sort(
        F.filter(
            F.split(_extract_url_part(url, 3), "&"),
            lambda parameter: ~parameter.rlike(_TRACKING_PARAM),
        )
    )
    query = F.when(F.size(parameters) > 0, F.array_join(parameters, "&"))
    return F.when(
        host != "",
        F.concat_ws("?", F.concat(host, F.rtrim(extract_path(url), F.lit("/"))), query),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _best_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the highest-priority matching rule, or null if none matches."""
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict == ALLOW),
    )
    match_exprs = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in rules_by_priority
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
