SELECT prestamo.*, dvrun, pnombre, appaterno, apmaterno, mail, carreraid
FROM prestamo
LEFT JOIN persona ON numrun = alumnoid
