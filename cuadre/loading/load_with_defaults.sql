SELECT numrut, dvrut, appaterno, apmaterno, nombre, 0 AS foto_bytes, NULL::VARCHAR AS celular,
    NULL::DATE AS fecnac, fecing, sueldo
FROM trabajador
