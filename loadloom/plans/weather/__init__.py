"""Jobs that derive regional and metro weather from station reports and check the station network."""
