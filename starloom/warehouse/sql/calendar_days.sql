-- The day dimension. Easter follows Gauss's rule for the years 1900 to 2099.
WITH days AS (
    SELECT unnest(generate_series(DATE '1996-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d
), moon AS (
    SELECT d,
           (19 * (year(d) % 19) + 24) % 30 AS to_moon,
           (2 * (year(d) % 4) + 4 * (year(d) % 7) + 6 * to_moon + 5) % 7 AS to_sunday,
           to_moon + to_sunday - if(to_sunday = 6 AND to_moon >= 28, 7, 0) AS after_march_22,
           d - make_date(year(d), 3, 22) - after_march_22 AS after_easter
    FROM days
), named AS (
    SELECT d,
           CASE WHEN after_easter = -2 THEN 'Sexta-feira Santa (Paixão de Cristo)'
                ELSE CASE strftime(d, '%m-%d')
                    WHEN '01-01' THEN 'Confraternização Universal'
                    WHEN '04-21' THEN 'Tiradentes'
                    WHEN '05-01' THEN 'Dia do Trabalho'
                    WHEN '09-07' THEN 'Independência do Brasil'
                    WHEN '10-12' THEN 'Nossa Senhora Aparecida'
                    WHEN '11-02' THEN 'Finados'
                    WHEN '11-15' THEN 'Proclamação da República'
                    WHEN '11-20' THEN if(year(d) >= 2024, 'Consciência Negra', NULL)
                    WHEN '12-25' THEN 'Natal' END
           END AS holiday,
           CASE after_easter WHEN -47 THEN 'Carnaval (ponto facultativo)'
                             WHEN 60 THEN 'Corpus Christi (ponto facultativo)' END AS optional_day
    FROM moon
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
       if(month(d) < 7, 1, 2) AS semester, quarter(d)::INT AS quarter, month(d)::INT AS month,
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro',
        'outubro', 'novembro', 'dezembro'][month(d)] AS month_name,
       day(d)::INT AS day, dayofweek(d)::INT + 1 AS weekday,
       ['domingo', 'segunda-feira', 'terça-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira',
        'sábado'][dayofweek(d) + 1] AS weekday_name,
       isodow(d) >= 6 AS is_weekend, holiday IS NOT NULL AS is_holiday,
       optional_day IS NOT NULL AS is_optional_day, coalesce(optional_day, holiday) AS holiday_name
FROM named
