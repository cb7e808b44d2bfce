"""Master-data synchronisation on Spark: sync client, service point and ATM catalogs into master tables."""
