"""DataFrame -> DataFrame transformations: dimensions, usage facts, the
nearest-stop search, route performance, dashboards, weather, quality rules,
correlation, the forecast model and table maintenance. Nothing here reads or
writes storage; the plans do."""
