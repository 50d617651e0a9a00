SELECT doc_id, lang, quality, 'both' AS side FROM documents JOIN labels USING (doc_id)
UNION ALL SELECT doc_id, lang, NULL, 'document_only' FROM documents ANTI JOIN labels USING (doc_id)
UNION ALL SELECT doc_id, NULL, quality, 'label_only' FROM labels ANTI JOIN documents USING (doc_id)
