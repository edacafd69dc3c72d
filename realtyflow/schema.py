"""Field lists, thresholds and vocabularies shared by every job.

The values here define the data model of the listing and sold ledgers and of
the curated tables built from them; results depend on them exactly.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Listings ledger columns, in ledger order (70 fields).
LISTING_FIELDS = (
    "OriginalListPrice", "ListingKey", "CloseDate", "ClosePrice", "ListAgentFirstName",
    "ListAgentLastName", "Latitude", "Longitude", "UnparsedAddress", "PropertyType",
    "LivingArea", "ListPrice", "DaysOnMarket", "ListOfficeName", "BuyerOfficeName",
    "CoListOfficeName", "ListAgentFullName", "CoListAgentFirstName", "CoListAgentLastName",
    "BuyerAgentMlsId", "BuyerAgentFirstName", "BuyerAgentLastName", "FireplacesTotal",
    "AssociationFeeFrequency", "AboveGradeFinishedArea", "ListingKeyNumeric", "MLSAreaMajor",
    "TaxAnnualAmount", "CountyOrParish", "MlsStatus", "ElementarySchool", "AttachedGarageYN",
    "ParkingTotal", "BuilderName", "PropertySubType", "LotSizeAcres", "SubdivisionName",
    "BuyerOfficeAOR", "YearBuilt", "StreetNumberNumeric", "ListingId", "BathroomsTotalInteger",
    "City", "TaxYear", "BuildingAreaTotal", "BedroomsTotal", "ContractStatusChangeDate",
    "ElementarySchoolDistrict", "CoBuyerAgentFirstName", "PurchaseContractDate",
    "ListingContractDate", "BelowGradeFinishedArea", "BusinessType", "StateOrProvince",
    "CoveredSpaces", "MiddleOrJuniorSchool", "FireplaceYN", "Stories", "HighSchool", "Levels",
    "LotSizeDimensions", "LotSizeArea", "MainLevelBedrooms", "NewConstructionYN", "GarageSpaces",
    "HighSchoolDistrict", "PostalCode", "AssociationFee", "LotSizeSquareFeet",
    "MiddleOrJuniorSchoolDistrict",
)

# Sold ledger columns, in ledger order (80 fields).
SOLD_FIELDS = (
    "BuyerAgentAOR", "ListAgentAOR", "Flooring", "ViewYN", "WaterfrontYN", "BasementYN",
    "PoolPrivateYN", "OriginalListPrice", "ListingKey", "ListAgentEmail", "CloseDate",
    "ClosePrice", "ListAgentFirstName", "ListAgentLastName", "Latitude", "Longitude",
    "UnparsedAddress", "PropertyType", "LivingArea", "ListPrice", "DaysOnMarket",
    "ListOfficeName", "BuyerOfficeName", "CoListOfficeName", "ListAgentFullName",
    "CoListAgentFirstName", "CoListAgentLastName", "BuyerAgentMlsId", "BuyerAgentFirstName",
    "BuyerAgentLastName", "FireplacesTotal", "AssociationFeeFrequency", "AboveGradeFinishedArea",
    "ListingKeyNumeric", "MLSAreaMajor", "TaxAnnualAmount", "CountyOrParish", "MlsStatus",
    "ElementarySchool", "AttachedGarageYN", "ParkingTotal", "BuilderName", "PropertySubType",
    "LotSizeAcres", "SubdivisionName", "BuyerOfficeAOR", "YearBuilt", "StreetNumberNumeric",
    "ListingId", "BathroomsTotalInteger", "City", "TaxYear", "BuildingAreaTotal", "BedroomsTotal",
    "ContractStatusChangeDate", "ElementarySchoolDistrict", "CoBuyerAgentFirstName",
    "PurchaseContractDate", "ListingContractDate", "BelowGradeFinishedArea", "BusinessType",
    "StateOrProvince", "CoveredSpaces", "MiddleOrJuniorSchool", "FireplaceYN", "Stories",
    "HighSchool", "Levels", "LotSizeDimensions", "LotSizeArea", "MainLevelBedrooms",
    "NewConstructionYN", "GarageSpaces", "HighSchoolDistrict", "PostalCode", "AssociationFee",
    "LotSizeSquareFeet", "MiddleOrJuniorSchoolDistrict", "OriginatingSystemName",
    "OriginatingSystemSubName",
)

KEY = "ListingKey"

# Date fields typed to UTC timestamps by curation.
DATE_FIELDS = ("CloseDate", "PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate")

# Number fields typed to doubles by curation.
NUMBER_FIELDS = (
    "ClosePrice", "OriginalListPrice", "ListPrice", "LivingArea", "DaysOnMarket",
    "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude",
)

# Number fields of the quality projection (the curation numbers less ListPrice).
AUDIT_NUMBER_FIELDS = (
    "ClosePrice", "OriginalListPrice", "LivingArea", "DaysOnMarket",
    "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude",
)

FLAG_COLUMNS = (
    "listing_after_close_flag",
    "purchase_after_close_flag",
    "negative_timeline_flag",
    "invalid_coordinates_flag",
)

# Columns every curated ledger carries, first and in this order.
REQUIRED_FIELDS = (
    "ListingKey", "ListingContractDate", "CloseDate", "OriginalListPrice", "ClosePrice",
    "City", "PostalCode",
)

# Dashboard whitelist: curated columns, in output order after the required ones.
DASHBOARD_FIELDS = (
    "ListingKey", "ListingContractDate", "PurchaseContractDate", "ContractStatusChangeDate",
    "CloseDate", "OriginalListPrice", "ClosePrice", "City", "PostalCode", "ListPrice",
    "MlsStatus", "PropertyType", "PropertySubType", "CountyOrParish", "StateOrProvince",
    "MLSAreaMajor", "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger", "LivingArea",
    "BuildingAreaTotal", "LotSizeSquareFeet", "LotSizeAcres", "YearBuilt", "Latitude",
    "Longitude", "GarageSpaces", "ParkingTotal", "AssociationFee", "ListOfficeName",
    "BuyerOfficeName",
)

YEAR_MONTH = "year_month"
RATE = "rate_30yr_fixed"

# A column is sparse when strictly more than this share of its values is missing.
SPARSE_THRESHOLD = 0.90

# Text that counts as a missing value besides null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Approximate California envelope used for the coordinate quality flag.
LATITUDE_RANGE = (32.0, 42.0)
LONGITUDE_RANGE = (-125.0, -114.0)

# Incremental syncs start here when a ledger has no valid business date.
FALLBACK_START = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Weekly rate series columns.
RATE_DATE_COLUMN = "observation_date"
RATE_VALUE_COLUMN = "MORTGAGE30US"


class LedgerSpec:
    """What distinguishes the listings ledger from the sold ledger."""

    def __init__(self, name, fields, date_column, export_table, prefix, closed_only):
        self.name = name
        self.fields = tuple(fields)
        self.date_column = date_column
        self.export_table = export_table
        self.prefix = prefix
        self.closed_only = closed_only

    def with_prefix(self, prefix: str) -> "LedgerSpec":
        return LedgerSpec(self.name, self.fields, self.date_column, self.export_table,
                          prefix, self.closed_only)

    def __repr__(self) -> str:
        return f"LedgerSpec({self.name!r}, prefix={self.prefix!r})"


LISTINGS = LedgerSpec("listings", LISTING_FIELDS, "ListingContractDate", "listing_exports",
                      "listings_", closed_only=False)
SOLD = LedgerSpec("sold", SOLD_FIELDS, "CloseDate", "sold_exports", "sold_", closed_only=True)
LEDGERS = {"listings": LISTINGS, "sold": SOLD}
