SELECT codproducto, descripcion, vunitario,
    CASE
        WHEN codproducto <= 10 THEN 11
        WHEN codproducto BETWEEN 12 AND 26 THEN 27
        ELSE codproducto_rel
    END AS codproducto_rel
FROM producto
