"""DuckDB SQL reference implementations of selected queries. Only the tests execute them."""

# One row per source. A source is capped if scaling all weighted allocations up to the point where
# it reaches its cap stays within the total budget.
SOURCE_TARGETS_SQL = r"""
WITH sources AS (
    SELECT source, source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM (SELECT source,
                 sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT
                     AS source_size
          FROM documents GROUP BY source)
),
marked AS (
    SELECT *, (SELECT sum(least(2 * source_size, weight * 2 * own.source_size / own.weight))
                      <= 1.5 * sum(source_size)
               FROM sources) AS is_capped
    FROM sources own
)
SELECT source, source_size,
       if(is_capped, 2 * source_size,
          weight * sum(if(is_capped, -0.5, 1.5) * source_size) OVER ()
                 / sum(if(is_capped, 0, weight)) OVER ())::DOUBLE AS target
FROM marked
"""

NEAREST_SIGN_CODES_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INT FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE embedding IS NOT NULL
)
SELECT query.vec_id AS query_id,
       (row_number() OVER nearest)::INT AS rank,
       item.vec_id, bit_count(xor(query.code, item.code))::INT AS distance
FROM codes query JOIN codes item ON query.vec_id % 20 = 0 AND query.vec_id <> item.vec_id
WINDOW nearest AS (PARTITION BY query.vec_id
                   ORDER BY bit_count(xor(query.code, item.code)), item.vec_id)
QUALIFY rank <= 10
"""
