WITH names (source_label, name) AS (
    VALUES ('Argentina', 'Argentina'), ('Austria', 'Áustria'), ('Belgium', 'Bélgica'),
           ('Brazil', 'Brasil'), ('Canada', 'Canadá'), ('Denmark', 'Dinamarca'),
           ('Finland', 'Finlândia'), ('France', 'França'), ('Germany', 'Alemanha'),
           ('Ireland', 'Irlanda'), ('Italy', 'Itália'), ('Mexico', 'México'),
           ('Norway', 'Noruega'), ('Poland', 'Polônia'), ('Portugal', 'Portugal'),
           ('Spain', 'Espanha'), ('Sweden', 'Suécia'), ('Switzerland', 'Suíça'),
           ('UK', 'Reino Unido'), ('USA', 'Estados Unidos'), ('Venezuela', 'Venezuela')
), used (source_label) AS (
    SELECT ship_country FROM export_orders UNION ALL SELECT country FROM export_masters
)
SELECT source_label, coalesce(name, source_label) AS country, name IS NOT NULL AS is_mapped,
       count(*) AS occurrences
FROM used LEFT JOIN names USING (source_label)
WHERE source_label IS NOT NULL
GROUP BY ALL
