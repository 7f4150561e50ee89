WITH by_tag AS (
    SELECT *, unnest(CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END) AS tag FROM loan_applications
), by_pledge AS (
    SELECT *, unnest(CASE WHEN len(pledges) > 0 THEN pledges ELSE [NULL] END) AS pledge FROM by_tag
)
SELECT application_id, tag AS tags, attrs, pledge.kind AS pledges_kind, pledge.worth AS pledges_worth,
    unnest(CASE WHEN len(pledge.liens) > 0 THEN pledge.liens ELSE [NULL] END) AS pledges_liens
FROM by_pledge
