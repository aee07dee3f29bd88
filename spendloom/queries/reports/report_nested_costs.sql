WITH by_service AS (
    SELECT invoice_month, account_id, coalesce(project_id, 'No-project') AS project,
        coalesce(service, 'No-service') AS name,
        sum((cost * (1 + markup) + credit) / per_dollar) AS total
    FROM billed_lines WHERE provider_type = 'GCP' GROUP BY ALL
), by_project AS (
    SELECT invoice_month, account_id, project, sum(total) AS project_total,
        list({'service': name, 'total_cost': total} ORDER BY lower(name), name) AS services
    FROM by_service GROUP BY ALL
)
SELECT invoice_month, account_id, sum(project_total) AS total_cost,
    list({'project_id': project, 'services': services} ORDER BY lower(project), project) AS projects
FROM by_project
GROUP BY ALL
