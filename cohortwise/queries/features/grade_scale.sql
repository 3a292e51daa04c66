-- Letter grades with their ordinals and default points.
SELECT letter, ordinal, default_points::DOUBLE AS default_points
FROM (
    VALUES ('F', 1, 0), ('Abs', 2, 0), ('Con', 3, 0), ('D', 4, 2.0), ('D+', 5, 2.2), ('C', 6, 2.4), ('C+', 7, 2.7),
        ('P', 8, 0), ('B', 9, 3.0), ('B+', 10, 3.3), ('A', 11, 3.7), ('A+', 12, 4.0)
) AS grades (letter, ordinal, default_points)
