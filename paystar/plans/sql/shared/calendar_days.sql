-- The calendar dimension. DuckDB has no CRC-32, so the key is computed bit by bit.
SELECT
    CAST(xor(
        list_reduce(
            list_transform(
                range(64), lambda i: CAST((ascii(time_id[i // 8 + 1]) >> (i % 8)) & 1 AS BIGINT)
            ),
            lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384),
            4294967295
        ),
        4294967295
    ) AS VARCHAR) AS surrogate_time_id,
    time_id,
    dates,
    CAST(year(dates) AS INT) AS year,
    CAST(quarter(dates) AS INT) AS quarter,
    CAST(month(dates) AS INT) AS month,
    CAST(weekofyear(dates) AS INT) AS week,
    CAST(day(dates) AS INT) AS day,
    dayname(dates) AS day_of_week,
    CAST(year(dates) AS INT) AS fiscal_year,
    CAST(quarter(dates) AS INT) AS fiscal_quarter
FROM (
    SELECT CAST(midnight AS DATE) AS dates, strftime(midnight, '%Y%m%d') AS time_id
    FROM generate_series(DATE '1995-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days (midnight)
)
