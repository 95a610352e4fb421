"""Pipeline jobs that load bronze, build silver and gold, and keep the layers up to date."""
