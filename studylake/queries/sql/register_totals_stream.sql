SELECT app_name, count(*) AS total FROM {registrations} GROUP BY ALL
