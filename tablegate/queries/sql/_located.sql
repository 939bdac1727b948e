FROM facilities WHERE abs(lat) <= 90 AND abs(lon) <= 180
