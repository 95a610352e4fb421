"""Sales, product and customer reports over orders and items deduplicated to their latest version."""
