"""IP geolocation: the network-to-country database and traffic reports by country."""
