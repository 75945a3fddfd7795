"""Analytics reports for publishers, built on top of the marts."""
