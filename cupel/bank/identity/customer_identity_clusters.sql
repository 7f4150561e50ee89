SELECT * FROM ${customer_clusters}
