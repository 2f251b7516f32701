-- Files of the KMeans/Training folder with their line counts.
SELECT path, count(*) AS lines, max(modified_at) AS modified_at
FROM landed_lines
WHERE starts_with(path, 's3a://shop-landing-zone/KMeans/Training/')
  AND length(path) > length('s3a://shop-landing-zone/KMeans/Training/')
  AND NOT regexp_matches(substr(path, length('s3a://shop-landing-zone/KMeans/Training/') + 1), '(^|/)[._]')
GROUP BY path
