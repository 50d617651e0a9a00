SELECT vec_id, len(embedding)::INT AS element_count,
       len(list_filter(embedding, lambda x: x > 0))::INT AS positive_count,
       CASE WHEN embedding IS NOT NULL THEN coalesce(list_sum(embedding::DOUBLE[]), 0) END AS element_sum,
       list_max(embedding)::DOUBLE AS element_max
FROM embeddings
