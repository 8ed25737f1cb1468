-- The typed catalog table, unchanged by an Avro round trip.
SELECT object_id, id, cat, name, author, series_t, sequence_i, genre_s, in_stock, price, list_price, pages_i, published, updated_at, tags, dims, attrs, cover FROM catalog_records
