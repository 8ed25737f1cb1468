-- Catalog rows as pipe-joined lines, nulls as \N.
SELECT concat_ws('|',
  coalesce(CAST(object_id AS VARCHAR), '\N'), coalesce(id, '\N'), coalesce(name, '\N'),
  coalesce(author, '\N'), coalesce(series_t, '\N'), coalesce(CAST(sequence_i AS VARCHAR), '\N'),
  coalesce(CAST(pages_i AS VARCHAR), '\N'), coalesce(CAST(in_stock AS VARCHAR), '\N'),
  coalesce(CAST(published AS VARCHAR), '\N'), coalesce(CAST(updated_at AS VARCHAR), '\N')) AS "Value"
FROM catalog_records
