"""DuckDB reference SQL for the stored model's loss."""

from farecraft.plans import shared_sql as sql

BATCH_LOSSES = f"""
SELECT batch_no, count(*)::INTEGER AS pairs, 1 - avg(score) AS loss, avg(loss) OVER () AS epoch_loss
FROM (
    SELECT (row_number() OVER (ORDER BY record_id) - 1) // 32 AS batch_no,
           {sql.cosine_similarity("u.vector", "f.vector")} AS score
    FROM ({sql.vectors("user_flight_records", "record_id, user_id", "flight")}) f
    JOIN ({sql.vectors("user_preference", "user_id", "user")}) u USING (user_id)
) GROUP BY batch_no
"""
