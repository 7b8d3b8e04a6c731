"""Views, dashboard cards and advanced analytics over the star schema."""
