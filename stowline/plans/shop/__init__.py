"""Reports and table maintenance jobs for the shop and the lending library."""
