-- Service and operator pairs with two or more active schedule items, with the picked schedule.
WITH items AS (
    SELECT s.*, unnest(string_split(coalesce(s.telco, 'Unknown'), ',')) AS item FROM sam_sub_schedule s
), c AS (
    SELECT country_code, serviceid, item AS operator_code, CAST(count(*) AS BIGINT) AS active_schedules,
           list_sort(list(scheduleid)) AS scheduleids
    FROM items WHERE status = 'A' GROUP BY ALL HAVING count(*) >= 2
)
SELECT c.*, p.scheduleid AS picked_scheduleid
FROM c LEFT JOIN picked_schedules p
  ON p.country_code = c.country_code AND p.serviceid = CAST(c.serviceid AS VARCHAR)
 AND p.operator_code = c.operator_code
