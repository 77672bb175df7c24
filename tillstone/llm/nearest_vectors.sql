-- For every fiftieth embedding, the five others with the largest inner product, after flooring to 256ths.
WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([two[1] * two[2] FOR two IN list_zip(asking.vector, other.vector)]), 0)::BIGINT AS score
    FROM quantized AS asking JOIN quantized AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
