SELECT risk_factor, count(*) AS count
FROM (SELECT unnest(string_split(risk_reasons, '; ')) AS risk_factor FROM at_risk_students)
GROUP BY ALL
