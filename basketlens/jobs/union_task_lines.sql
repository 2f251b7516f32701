-- All lines of the KMeans/Training folder's files.
SELECT path, value
FROM landed_lines
WHERE starts_with(path, 's3a://shop-landing-zone/KMeans/Training/')
  AND length(path) > length('s3a://shop-landing-zone/KMeans/Training/')
  AND NOT regexp_matches(substr(path, length('s3a://shop-landing-zone/KMeans/Training/') + 1), '(^|/)[._]')
