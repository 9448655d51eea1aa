SELECT * FROM (VALUES
    ('HIGH', 220, 50, 50, 550),
    ('MEDIUM', 255, 165, 0, 400),
    ('LOW', 40, 180, 80, 280)
) AS styles (level, color_r, color_g, color_b, radius)
