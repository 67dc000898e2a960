-- Every chart point of one city.
-- Uses: chart_points
SELECT series, label, x, value FROM chart_points WHERE city = '澜栖市'
