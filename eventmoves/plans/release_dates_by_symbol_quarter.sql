-- Scraped release dates per normalized symbol and quarter, every copy kept, ascending.
SELECT upper(trim(quote, ' ' || chr(9))) AS quote, CAST(qtr AS INTEGER) AS qtr,
       list_sort(list(release_date)) AS dates, CAST(count(*) AS INTEGER) AS n
FROM earnings_releases
WHERE release_date IS NOT NULL AND qtr IS NOT NULL
GROUP BY 1, 2
