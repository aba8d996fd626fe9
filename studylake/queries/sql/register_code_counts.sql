SELECT app_code, count(*) AS num FROM {registrations} GROUP BY ALL
