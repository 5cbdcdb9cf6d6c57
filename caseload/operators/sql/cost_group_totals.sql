WITH shared AS (
    SELECT patient_count / count(*) OVER (PARTITION BY disease) AS share,
           cost,
           list_distinct([trim(item, ' ') FOR item IN string_split(group_ids, ',')
                          IF trim(item, ' ') <> '']) AS ids
    FROM ({{disease_counts}})
    JOIN ({{price_rows}}) USING (disease)
), paid AS (
    SELECT unnest(payers) AS group_id, share / len(payers) AS share, cost
    FROM (SELECT *, CASE WHEN len(ids) > 0 THEN ids ELSE [NULL] END AS payers FROM shared)
)
SELECT group_id, sum(share) AS patient_share, sum(share * cost) AS total_cost
FROM paid
GROUP BY group_id
