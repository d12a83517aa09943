SELECT * FROM fact WHERE startTs::DATE BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'
