"""Reports on writers (prescribers) of the focus product for the main sales force."""
