"""The dashboard's reports and chart series, and the jobs that publish them."""
