(SELECT CASE WHEN s LIKE '%.%' OR s LIKE '%e%' OR s LIKE '%n%' THEN s ELSE s || '.0' END
 FROM (SELECT CASE
   WHEN CAST(printf('%.1g', ${x}) AS FLOAT) = ${x} THEN printf('%.1g', ${x})
   WHEN CAST(printf('%.2g', ${x}) AS FLOAT) = ${x} THEN printf('%.2g', ${x})
   WHEN CAST(printf('%.3g', ${x}) AS FLOAT) = ${x} THEN printf('%.3g', ${x})
   WHEN CAST(printf('%.4g', ${x}) AS FLOAT) = ${x} THEN printf('%.4g', ${x})
   WHEN CAST(printf('%.5g', ${x}) AS FLOAT) = ${x} THEN printf('%.5g', ${x})
   WHEN CAST(printf('%.6g', ${x}) AS FLOAT) = ${x} THEN printf('%.6g', ${x})
   WHEN CAST(printf('%.7g', ${x}) AS FLOAT) = ${x} THEN printf('%.7g', ${x})
   WHEN CAST(printf('%.8g', ${x}) AS FLOAT) = ${x} THEN printf('%.8g', ${x})
   ELSE printf('%.9g', ${x}) END AS s))
