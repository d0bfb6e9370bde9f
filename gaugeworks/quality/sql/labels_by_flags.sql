SELECT * FROM (VALUES
    (false, false, false, 'saudavel'),
    (true, false, false, 'outlier'),
    (false, true, false, 'spike'),
    (false, false, true, 'congelado'),
    (true, true, false, 'outlier_spike'),
    (false, true, true, 'congelado_spike'),
    (true, false, true, 'outlier_congelado'),
    (true, true, true, 'congelado')
) AS flags(is_outlier, is_spike, is_frozen, label)
