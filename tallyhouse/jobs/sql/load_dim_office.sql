SELECT * FROM dim_office
