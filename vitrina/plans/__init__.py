"""Jobs: star-schema build and load, cube, KPIs, web analytics, context tables, mining."""
