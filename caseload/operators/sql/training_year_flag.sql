-- Whether a year trains: 'cccccccc' is 80% of the way through the 32-bit range.
coalesce(md5('42:' || try_cast(trunc(year) AS BIGINT)) < 'cccccccc', false)
