"""Jobs that serve dispatchers' requests about the fleet from the ride event stream."""
