y BETWEEN -33.75 AND 5.27 AND x BETWEEN -73.99 AND -32.39
