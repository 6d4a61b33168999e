-- Every date from 1 January of the first event year to 31 December of the last.
WITH b AS (
    SELECT min(TRY_CAST(CreationTime AS TIMESTAMP)) AS lo, max(TRY_CAST(CreationTime AS TIMESTAMP)) AS hi
    FROM activity_events
), d AS (
    SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS Date
    FROM b WHERE lo IS NOT NULL
)
SELECT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS MonthNo,
       monthname(Date) AS Month, CAST(quarter(Date) AS INTEGER) AS QuarterNo,
       'Qtr ' || quarter(Date) AS Quarter, CAST(day(Date) AS INTEGER) AS Day
FROM d
