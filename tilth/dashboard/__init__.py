"""Tables and KPIs for the dashboard of historical and projected harvests."""
