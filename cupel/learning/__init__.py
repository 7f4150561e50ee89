"""Machine learning counterparts of the fixed rules: imputation, segmentation and anomaly scoring."""
