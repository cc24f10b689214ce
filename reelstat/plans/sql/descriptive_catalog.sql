-- The descriptively cleaned catalog: required fields present, placeholders for missing
-- text, numbers parsed from text (unparsable stay null), no range check, and the
-- earliest-arriving row per movie_id.
SELECT movie_id, title, original_title, year, rating_score, rating_count, collect_count,
       genres, countries, directors, summary
FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY src_row) AS rn
  FROM (
    SELECT src_row, movie_id, title,
      COALESCE(original_title, '未知') AS original_title,
      CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(year, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS year,
      CASE WHEN regexp_full_match(trim(rating_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(trim(rating_score, ' ') AS DOUBLE) END AS rating_score,
      CASE WHEN regexp_full_match(trim(rating_count, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(rating_count, ' '), '^[+-]?[0-9]+') AS BIGINT) END AS rating_count,
      CASE WHEN regexp_full_match(trim(collect_count, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(collect_count, ' '), '^[+-]?[0-9]+') AS BIGINT) END AS collect_count,
      COALESCE(genres, '未知') AS genres,
      COALESCE(countries, '未知') AS countries,
      COALESCE(directors, '未知') AS directors,
      COALESCE(summary, '暂无简介') AS summary
    FROM movies_raw
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL AND rating_score IS NOT NULL
  ) parsed
) ranked
WHERE rn = 1
