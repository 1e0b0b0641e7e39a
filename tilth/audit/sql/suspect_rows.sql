SELECT row_no, department, year, yield, area, production,
       (area = 0) IS TRUE AS zero_area, (production = 0) IS TRUE AS zero_production,
       (area > 0 AND area < 100) IS TRUE AS small_area
FROM {harvest_reports}
WHERE zero_area OR zero_production OR small_area
