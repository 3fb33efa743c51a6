"""DataFrame operators for keyed time series, independent of the electricity domain and of file layouts."""
