"""The star schema: staging views, dimensions, facts and the four marts."""
