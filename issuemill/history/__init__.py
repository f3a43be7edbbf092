"""Change history across loads, which the bronze layer retains and the fact tables overwrite."""
