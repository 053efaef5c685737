"""Reports on valid trips: revenue, ridership, fleet utilisation, zones and the route network."""
