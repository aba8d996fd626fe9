SELECT *, (row_number() OVER (ORDER BY num DESC, province))::INT AS rk FROM {province_views_stream} QUALIFY rk <= 3
