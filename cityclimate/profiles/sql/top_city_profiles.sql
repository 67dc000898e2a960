-- Every chart point of the ten most comfortable cities.
-- Uses: yearly_top_cities, chart_points
SELECT rank, city, series, label, x, value FROM yearly_top_cities JOIN chart_points USING (city)
