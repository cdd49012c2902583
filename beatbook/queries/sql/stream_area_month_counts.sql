SELECT lsoa_code, month, crimes, longitude, latitude FROM {{crimes_by_lsoa_latlong_month}}
