SELECT numrut, dvrut, nombre, appaterno, apmaterno, sueldo
FROM trabajador
WHERE apmaterno = 'PEREZ'
