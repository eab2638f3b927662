"""Reports over the booking fact."""
