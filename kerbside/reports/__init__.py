"""Reports on revenue, demand, the fleet and passengers."""
