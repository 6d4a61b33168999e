-- Events along the calendar hierarchy of CreationTime: year, quarter, month, day.
WITH ev AS (
    SELECT CAST(TRY_CAST(CreationTime AS TIMESTAMP) AS DATE) AS d
    FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, CreationTime DESC NULLS LAST) = 1
), p AS (
    SELECT CAST(year(d) AS INTEGER) AS Year, CAST(quarter(d) AS INTEGER) AS QuarterNo,
           CAST(month(d) AS INTEGER) AS MonthNo, CAST(day(d) AS INTEGER) AS Day
    FROM ev WHERE d IS NOT NULL
)
SELECT CASE grouping(Year, QuarterNo, MonthNo, Day)
         WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' ELSE 'year' END AS level,
       Year, QuarterNo, MonthNo, Day, count(*) AS event_count
FROM p GROUP BY ROLLUP (Year, QuarterNo, MonthNo, Day)
HAVING grouping(Year, QuarterNo, MonthNo, Day) <> 15
