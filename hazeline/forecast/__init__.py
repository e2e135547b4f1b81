"""Next-reading PM2.5 forecasting and station clustering with MLlib."""
