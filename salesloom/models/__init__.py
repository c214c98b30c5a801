"""Models trained on sales history: forecasting, rep assignment, lapse risk and segmentation."""
