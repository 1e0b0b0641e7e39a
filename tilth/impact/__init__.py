"""Impact of forecast yields on revenue, food security, land use and carbon emissions."""
