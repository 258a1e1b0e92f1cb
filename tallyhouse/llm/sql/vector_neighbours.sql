WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
      AND len([part FOR part IN embedding IF part <> 0]) > 0
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_inner_product(asking.embedding, offered.embedding) AS score
    FROM usable AS asking
    JOIN usable AS offered ON len(asking.embedding) = len(offered.embedding) AND asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
